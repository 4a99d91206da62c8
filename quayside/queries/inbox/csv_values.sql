-- uses: csv_lines
WITH needed(dataset, name, kind) AS (
    VALUES ('orders', 'order_id', 'bigint'), ('orders', 'region', 'text'), ('orders', 'product', 'text'),
           ('orders', 'order_date', 'date'), ('orders', 'requested_delivery_date', 'date'),
           ('orders', 'actual_delivery_date', 'date'), ('orders', 'quantity', 'int'),
           ('production', 'date', 'date'), ('production', 'plant', 'text'), ('production', 'region', 'text'),
           ('production', 'product', 'text'), ('production', 'produced_quantity', 'int'),
           ('production', 'production_capacity', 'int'),
           ('inventory', 'date', 'date'), ('inventory', 'region', 'text'), ('inventory', 'product', 'text'),
           ('inventory', 'stock_level', 'int'), ('inventory', 'warehouse_capacity', 'int')
), picked AS (
    SELECT l.file_id, l.line_number, name, kind,
           list_position(h.fields, name) AS place,
           l.fields[list_position(h.fields, name)] AS text,
           ifnull(len(l.fields) = len(h.fields), false) AS well_formed
    FROM csv_lines l
    JOIN csv_lines h ON h.file_id = l.file_id AND h.line_number = 0
    JOIN needed ON needed.dataset = l.dataset
)
SELECT file_id, line_number, name, place, text,
       well_formed AND (text IS NULL OR CASE kind
           WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
           WHEN 'bigint' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND ifnull(try_cast(text AS DATE) >= DATE '0001-01-01', false)
           ELSE true
       END) AS readable
FROM picked
