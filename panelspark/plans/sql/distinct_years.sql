SELECT DISTINCT year FROM prepared
