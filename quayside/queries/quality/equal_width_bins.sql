-- Bins the column `value` of a table `observations`, whose column `bins` says into how many.
WITH extent AS (
    SELECT bins,
           min(value) - IF(min(value) = max(value), 0.5, 0) AS low,
           max(value) + IF(min(value) = max(value), 0.5, 0) AS high
    FROM observations
    WHERE value IS NOT NULL
    GROUP BY bins
), edges AS (
    SELECT bin::INTEGER AS bin, bin = bins - 1 AS is_last,
           low + bin * (high - low) / bins AS lower_edge,
           IF(is_last, high, low + (bin + 1) * (high - low) / bins) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM extent)
)
SELECT bin, lower_edge, upper_edge, count(value) AS row_count
FROM edges
LEFT JOIN observations ON value >= lower_edge - 1e-12 AND value < IF(is_last, 'inf'::DOUBLE, upper_edge - 1e-12)
GROUP BY ALL
