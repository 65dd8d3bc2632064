"""DuckDB SQL equivalents of the ``order_files`` plans."""

_FIELD = '("(?:[^"]|"")+"|[^",]+)'
_FIELDS = ", ".join(
    f"regexp_extract(line, '^{','.join([_FIELD] * 5)}$', {group_index})"
    for group_index in range(1, 6)
)
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"

_WITH_UPLOADS = rf"""
WITH uploads AS (
    SELECT *, starts_with(object_name, 'batch_uploads/orders/') AND ends_with(object_name, '.csv') AS is_order_file
    FROM bucket_objects
),
records AS (
    SELECT upload_id, line_no,
           list_transform(
               [{_FIELDS}],
               lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) AS fields
    FROM uploads, unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY lines(line, line_no)
    WHERE is_order_file AND line_no > 1 AND line <> ''
),
verdicts AS (
    SELECT upload_id, count(*) AS data_lines,
           min(line_no) FILTER (NOT regexp_full_match(fields[4], '{_NUMBER}')) AS first_bad_line
    FROM records GROUP BY ALL
)"""

LOADED_ORDER_LINES = f"""{_WITH_UPLOADS}
SELECT upload_id, fields[1] AS id, fields[2] AS customer_id, fields[3] AS product_id,
       TRY_CAST(fields[4] AS DOUBLE) AS amount, fields[5] AS order_date
FROM records JOIN verdicts USING (upload_id) WHERE first_bad_line IS NULL"""

UPLOAD_OUTCOMES = f"""{_WITH_UPLOADS}
SELECT upload_id, object_name,
       CASE WHEN NOT is_order_file THEN 'ignored'
            WHEN first_bad_line IS NULL THEN 'loaded' ELSE 'failed' END AS outcome,
       if(outcome = 'loaded', coalesce(data_lines, 0), 0) AS rows_loaded, first_bad_line
FROM uploads LEFT JOIN verdicts USING (upload_id)"""

UNRESOLVED_FAILED_FILES = f"""
SELECT object_name, timezone('UTC', finalized_at) AS finalized_at, upload_id, first_bad_line,
       count(first_bad_line) OVER same_name AS failed_uploads,
       (sum(rows_loaded) OVER same_name)::BIGINT AS rows_loaded_earlier
FROM ({UPLOAD_OUTCOMES}) JOIN bucket_objects USING (upload_id, object_name)
WINDOW same_name AS (PARTITION BY object_name)
QUALIFY row_number() OVER (same_name ORDER BY finalized_at DESC, upload_id DESC) = 1 AND outcome = 'failed'
"""
