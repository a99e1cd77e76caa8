SELECT * FROM rated_headlines WHERE title IS NOT NULL AND tone IN (-1, 0, 1)
