SELECT id, name, artist FROM tracks WHERE popularity > 80
