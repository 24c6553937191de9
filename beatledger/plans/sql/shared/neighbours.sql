-- Bordering beats, in both orders.
SELECT beat AS beat_a, neighbour AS beat_b FROM beat_borders WHERE beat <> neighbour
UNION
SELECT neighbour, beat FROM beat_borders WHERE beat <> neighbour
