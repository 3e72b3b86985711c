SELECT * FROM prepared
