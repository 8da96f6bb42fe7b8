SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x,
    row_number() OVER (cell ORDER BY rating DESC, review_count DESC NULLS LAST, place_link)::INT AS rank_no,
    place_link, rating, count(*) OVER cell AS n_in_cell
FROM (SELECT * EXCLUDE (rank_no), unnest([1, 8, 64]) AS cells_per_degree FROM businesses WHERE is_rated AND is_located)
WINDOW cell AS (PARTITION BY cells_per_degree, floor(latitude * cells_per_degree), floor(longitude * cells_per_degree))
QUALIFY rank_no <= 5
