SELECT * FROM border_moves
