"""DuckDB reference queries for the ``api_users`` jobs."""

from cupel.plans.common_sql import (
    WITH_TABLES,
    parse_json_sql,
    json_string_sql,
    trim_sql,
)

REQUEST_OUTCOME = """
    CASE WHEN status_code IS NULL THEN 'no_response'
         WHEN status_code BETWEEN 400 AND 599 THEN 'http_error'
         WHEN json_valid(body) THEN 'landed' ELSE 'bad_json' END"""

_WITH_USERS = f"""{WITH_TABLES},
snapshots AS (FROM responses WHERE {REQUEST_OUTCOME} = 'landed' AND json_type({parse_json_sql("body")}) = 'ARRAY'),
users AS (
    SELECT request_id, position::INT AS position, fetched_at::DATE AS ingested_at,
           CASE WHEN json_type(item, '$.id') LIKE '%BIGINT' THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS user_id,
           {json_string_sql("item", "$.name")} AS name,
           {json_string_sql("item", "$.email")} AS email,
           {json_string_sql("item", "$.address.city")} AS city,
           {json_string_sql("item", "$.employer.name")} AS employer,
           fetched_at
    FROM snapshots, unnest(json_extract({parse_json_sql("body")}, '$[*]')) WITH ORDINALITY items(item, position)
)"""

LANDED_RESPONSES = f"""{WITH_TABLES}
SELECT request_id, {REQUEST_OUTCOME} AS outcome,
       if(outcome = 'landed', strftime(fetched_at, '%Y%m%d'), NULL) AS ingested_at,
       if(outcome = 'landed', strftime(fetched_at, 'users/ingested_at=%Y%m%d/users_%Y%m%d_%H%M%S.json'), NULL)
           AS landing_name,
       if(outcome = 'landed', body, NULL) AS body
FROM responses"""

LANDED_USERS = f"{_WITH_USERS} SELECT * EXCLUDE (fetched_at) FROM users"

USER_CHANGES = f"""{_WITH_USERS},
listed AS (
    SELECT request_id, user_id, arg_max(struct_pack(name, email, city, employer), position) AS state
    FROM users WHERE user_id IS NOT NULL GROUP BY ALL
),
successors AS (
    SELECT request_id, lead(request_id) OVER (PARTITION BY url ORDER BY fetched_at, request_id) AS next_id
    FROM snapshots
),
earlier AS (
    SELECT next_id AS request_id, user_id, state FROM listed JOIN successors USING (request_id)
    WHERE next_id IS NOT NULL
)
SELECT request_id, user_id,
       CASE WHEN old.state IS NULL THEN 'added' WHEN new.state IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old.state.email AS old_email, new.state.email AS new_email
FROM earlier old FULL JOIN listed new USING (request_id, user_id)
WHERE old.state IS DISTINCT FROM new.state"""

USERS_MATCHED_TO_CUSTOMERS = f"""{_WITH_USERS},
latest AS (
    SELECT user_id, lower({trim_sql("email")}) AS email FROM users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
),
owners AS (SELECT DISTINCT customer_id AS owner, lower({trim_sql("email")}) AS address FROM silver_customers)
SELECT user_id, email, count(owner) AS match_count, if(count(owner) = 1, min(owner), NULL) AS customer_id
FROM latest LEFT JOIN (FROM owners WHERE address LIKE '%@%.%') ON email = address
GROUP BY ALL"""

ENDPOINT_HEALTH = f"""{WITH_TABLES}
SELECT url, count(*) FILTER (outcome = 'landed') AS landed, count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_error, count(*) FILTER (outcome = 'bad_json') AS bad_json,
       max(fetched_at) FILTER (outcome = 'landed') AS last_landed_at,
       last(outcome ORDER BY fetched_at, request_id) AS latest_outcome
FROM (SELECT *, {REQUEST_OUTCOME} AS outcome FROM responses) GROUP BY url"""
