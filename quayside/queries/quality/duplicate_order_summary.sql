-- uses: duplicate_order_classes
SELECT count(*) AS duplicate_groups,
       count(*) FILTER (kind = 'identical') AS identical_groups,
       count(*) FILTER (kind = 'divergent') AS divergent_groups,
       ifnull(sum(row_count) FILTER (kind = 'divergent'), 0)::BIGINT AS divergent_rows
FROM duplicate_order_classes
