"""Sources and sinks: typed table readers, CSV import/export, revision files
and encoded export payloads."""
