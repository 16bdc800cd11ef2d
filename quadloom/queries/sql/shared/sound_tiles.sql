SELECT * FROM screened_tiles WHERE sound
