-- Terms that the statements in the sql folders share, in DuckDB's dialect.
WITH captured AS (
    SELECT DISTINCT 'listing_requests' AS topic, * FROM listing_requests
    UNION ALL BY NAME
    SELECT DISTINCT 'probe_requests' AS topic, * FROM probe_requests
),
-- Each message once. Bad UTF-8 is cut into its longest sequences, and each broken one becomes U+FFFD.
messages AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY appended_at, msg_partition, msg_offset) AS arrival,
        octet_length(msg_value) AS n_bytes,
        coalesce(try(decode(msg_value)), array_to_string(list_transform(
            regexp_extract_all(hex(msg_value),
                '(?:C[2-9A-F]|D.)(?:[89AB].)?|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
            lambda part: coalesce(try(decode(unhex(part))), chr(65533))), '')) AS text
    FROM captured
),
routed AS (
    SELECT *, CASE WHEN list_has_all(json_keys(document), ['additional_info', 'api_data']) THEN 'ingest'
        WHEN text <> '' THEN 'replay' ELSE 'reject' END AS route
    FROM (SELECT *, try_cast(text AS JSON) AS document FROM messages WHERE topic = 'listing_requests')
),
envelopes AS (
    SELECT *, document ->> 'additional_info' AS dataset_name,
        CASE json_type(document, '$.api_data') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'other' END AS payload_shape,
        CASE payload_shape WHEN 'object' THEN [document -> 'api_data'] ELSE document -> '$.api_data[*]' END AS pages,
        len(pages) AS n_rows,
        coalesce(list_sum([json_array_length(page, '$.data') FOR page IN pages]), 0)::BIGINT AS n_records,
        list_contains([json_type(page, '$.data') FOR page IN pages], 'ARRAY') IS TRUE AS has_data
    FROM routed WHERE route = 'ingest'
),
ingests AS (SELECT *, 'store/' || dataset_name || '.parquet' AS path FROM envelopes
    WHERE dataset_name IS NOT NULL AND has_data),
replays AS (SELECT *, text AS path FROM routed WHERE route = 'replay'),
datasets AS (
    SELECT dataset_name, 'store/' || dataset_name || '.parquet' AS path, max(written_at) AS written_at,
        count(*) AS n_rows, coalesce(sum(len(data)), 0)::BIGINT AS n_records, bool_or(data IS NOT NULL) AS has_data
    FROM stored_payloads GROUP BY dataset_name
),
-- Records of all three sources as JSON. The owner is an ingest's arrival number, or a path.
given_records AS (
    SELECT 'ingest' AS source, arrival::VARCHAR AS owner, row_pos, unnest(range(len(data))) AS record_pos,
        unnest(data) AS record
    FROM (SELECT arrival, row_pos, page -> '$.data[*]' AS data
        FROM (SELECT arrival, unnest(range(len(pages))) AS row_pos, unnest(pages) AS page FROM ingests))
    UNION ALL
    SELECT 'store', 'store/' || dataset_name || '.parquet', row_id, unnest(range(len(data))), to_json(unnest(data))
    FROM stored_payloads
    UNION ALL
    SELECT 'archive', file_path, snapshot_id, unnest(range(len(data))), to_json(unnest(data)) FROM archived_payloads
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY source, owner ORDER BY rating DESC NULLS LAST, row_pos, record_pos)::INT
        AS rank_no
    FROM (
        SELECT *, record ->> 'name' AS name, record ->> 'full_address' AS full_address, record ->> 'website' AS website,
            record ->> 'reviews_link' AS reviews_link, record ->> 'type' AS type, record ->> 'place_link' AS place_link,
            numbers[1] AS rating, numbers[2] AS latitude, numbers[3] AS longitude, numbers[4]::BIGINT AS review_count,
            record ->> 'phone_number' AS phone_number
        FROM (
            SELECT *, [CASE WHEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END
                FOR value IN record ->> ['rating', 'latitude', 'longitude', 'review_count']] AS numbers
            FROM given_records))
),
ingest_records AS (
    SELECT r.*, msg_partition, msg_offset, appended_at, arrival, dataset_name
    FROM records r JOIN ingests ON source = 'ingest' AND owner = arrival::VARCHAR
),
store_records AS (SELECT r.*, dataset_name FROM records r JOIN datasets ON source = 'store' AND owner = path),
archive_records AS (
    SELECT r.*, snapshot_id, fetched_at, dataset_name
    FROM records r JOIN archived_payloads ON source = 'archive' AND row_pos = snapshot_id
),
businesses AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS is_located,
        rating BETWEEN 1 AND 5 AS is_rated
    FROM archive_records WHERE place_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_link ORDER BY fetched_at DESC, snapshot_id DESC, record_pos DESC) = 1
),
-- Located businesses and search centres, and the distance from each to the businesses within 5 km.
spots AS (
    SELECT place_link, NULL AS snapshot_id, latitude, longitude FROM businesses WHERE is_located
    UNION ALL
    SELECT NULL, snapshot_id, parameters.lat, parameters.lng FROM archived_payloads
    WHERE abs(parameters.lat) <= 90 AND abs(parameters.lng) <= 180 AND (parameters.lat <> 0 OR parameters.lng <> 0)
),
distances AS (
    SELECT a.place_link, a.snapshot_id, b.place_link AS other_link, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_m
    FROM spots a JOIN spots b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
    WHERE b.place_link IS NOT NULL AND distance_m <= 5000
),
-- Everything that can answer a request, with its answer.
answers AS (
    SELECT source, owner, has_data, n_records,
        coalesce(names, []) AS names, coalesce(place_links, []) AS place_links, coalesce(ratings, []) AS ratings,
        coalesce(json_rows, []) AS json_rows
    FROM (
        SELECT 'ingest' AS source, arrival::VARCHAR AS owner, has_data, n_records FROM ingests
        UNION ALL SELECT 'store', path, has_data, n_records FROM datasets
        UNION ALL SELECT 'archive', file_path, data IS NOT NULL, len(data) FROM archived_payloads
    ) LEFT JOIN (
        SELECT source, owner, list(name ORDER BY rank_no) AS names, list(place_link ORDER BY rank_no) AS place_links,
            list(rating ORDER BY rank_no) AS ratings,
            list(json_merge_patch('{}', to_json(struct_pack(
                name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude
            )))::VARCHAR ORDER BY rank_no) AS json_rows
        FROM records WHERE rank_no <= 5 GROUP BY ALL
    ) USING (source, owner)
),
first_targets AS (
    SELECT * FROM answers WHERE source <> 'ingest'
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY source DESC) = 1
),
-- Valid ingests and replays with what answers them, if anything, when messages are handled in turn.
served AS (
    SELECT r.*, i.msg_partition AS source_partition, i.msg_offset AS source_offset, i.appended_at AS ingested_at, a.*
    FROM (
        SELECT route, msg_partition, msg_offset, appended_at, arrival, n_bytes, path FROM ingests
        UNION ALL SELECT route, msg_partition, msg_offset, appended_at, arrival, n_bytes, path FROM replays
    ) r
    ASOF LEFT JOIN ingests i ON r.path = i.path AND r.arrival >= i.arrival
    LEFT JOIN first_targets t ON t.owner = r.path
    LEFT JOIN answers a
        ON a.source = if(i.arrival IS NULL, t.source, 'ingest') AND a.owner = coalesce(i.arrival::VARCHAR, r.path)
),
-- The replays that the store answered, with the age of their data in seconds.
replay_ages AS (
    SELECT s.path[7:-9] AS dataset_name,
        (epoch_us(appended_at) - epoch_us(coalesce(ingested_at, written_at))) / 1e6 AS age
    FROM served s LEFT JOIN datasets USING (path) WHERE route = 'replay' AND s.has_data AND source <> 'archive'
),
-- Every text that is ever cleaned, with each step of cleaning it.
cleaned AS (
    SELECT text, regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS trimmed,
        translate(trimmed, '"''', '') AS unquoted, regexp_replace(unquoted, '\.parquet$', '') AS normal_name,
        CASE WHEN text <> '' THEN normal_name END AS clean_name, 'files/' || clean_name || '.parquet' AS probe_key,
        translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        translate(normal_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name
    FROM (
        SELECT text FROM messages WHERE topic = 'probe_requests'
        UNION SELECT dataset_name FROM ingests UNION SELECT dataset_name FROM datasets
        UNION SELECT dataset_name FROM archived_payloads UNION SELECT unnest([name, website]) FROM businesses)
),
probed_keys AS (
    SELECT probe_key, count(object_key) AS n_keys, min(object_key) AS first_key, n_keys > 0 AS is_listed
    FROM (SELECT DISTINCT probe_key FROM cleaned
        WHERE text IN (SELECT text FROM messages UNION ALL SELECT dataset_name FROM archived_payloads))
    LEFT JOIN store_objects ON starts_with(object_key, probe_key) GROUP BY probe_key
),
probes AS (
    SELECT m.*, c.* EXCLUDE (text), n_keys, first_key, is_listed IS TRUE AS is_listed
    FROM messages m LEFT JOIN cleaned c USING (text) LEFT JOIN probed_keys USING (probe_key)
    WHERE topic = 'probe_requests'
),
live_probes AS (
    SELECT p.*, first_ingest,
        CASE WHEN NOT is_listed AND first_ingest < appended_at THEN first_ingest END AS stored_since,
        is_listed OR stored_since IS NOT NULL AS is_hit
    FROM probes p LEFT JOIN (
        SELECT probe_key, min(appended_at) AS first_ingest
        FROM probed_keys JOIN ingests ON starts_with('files/' || dataset_name || '.parquet/', probe_key) GROUP BY ALL
    ) USING (probe_key)
),
written_names AS (
    SELECT dataset_name, max(written_at) AS last_written, count(*) FILTER (is_ingest) AS n_ingests
    FROM (SELECT dataset_name, written_at, false AS is_ingest FROM datasets
        UNION ALL SELECT dataset_name, appended_at, true FROM ingests)
    GROUP BY ALL
),
folder_keys AS (
    SELECT *, regexp_extract(object_key, '(?s)^files/(.*?)\.parquet/(.*)$', 1) AS dataset_name,
        regexp_extract(object_key, '(?s)^files/(.*?)\.parquet/(.*)$', 2) AS rest,
        rest <> '' AND NOT contains(rest, '/') AND rest[1] NOT IN ('_', '.') AS is_data_file
    FROM store_objects WHERE regexp_matches(object_key, '(?s)^files/.*\.parquet/')
),
snapshot_pairs AS (
    SELECT snapshot_id, dataset_name,
        lag(snapshot_id) OVER (PARTITION BY dataset_name ORDER BY fetched_at, snapshot_id) AS previous_id
    FROM archived_payloads WHERE dataset_name IS NOT NULL AND data IS NOT NULL QUALIFY previous_id IS NOT NULL
),
sightings AS (
    SELECT * FROM archive_records WHERE place_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, place_link ORDER BY record_pos DESC) = 1
)
