SELECT * FROM screened_chunks WHERE sound
