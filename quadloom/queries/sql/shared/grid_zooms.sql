-- Every zoom with half the world's side and the side of its tiles.
SELECT range::INT AS zoom, 20037508.342789244e0 AS h, 2 * h / 2 ** range AS span
FROM range(31)
