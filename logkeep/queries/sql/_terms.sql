-- Terms that the statements in this folder share. Times are UTC, and the run time is 2024-01-16 03:00:00.
WITH RECURSIVE
log AS (
    SELECT id, source, make_timestamp(epoch_us(event_time)) AS event_time,
        coalesce(user_name, '') AS user_name, coalesce(computer, '') AS computer,
        coalesce(application, '') AS application, connection_id, coalesce(event, '') AS event,
        coalesce(metadata, '') AS metadata, coalesce(data, '') AS data,
        coalesce(data_presentation, '') AS data_presentation, session_id, coalesce(file_name, '') AS file_name,
        coalesce(severity, '') AS severity, transaction_id, coalesce(remark, '') AS remark,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    FROM event_log
),
history AS (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM change_history),
polls AS (
    SELECT DISTINCT source, make_timestamp(epoch_us(probe_time)) AS probe_time, status,
        make_timestamp(epoch_us(latest_event_time)) AS latest_event_time, max_file_name,
        coalesce(status = 200, false) AS up
    FROM probes
),
settings AS (
    SELECT source, coalesce(depth_days, 20) AS depth_days, coalesce(offset_s, 0) AS offset_s,
        coalesce(wait_s, 60) AS wait_s, coalesce(max_restarts, 5) AS max_restarts,
        (TIMESTAMP '2024-01-16 03:00:00' + to_seconds(coalesce(offset_s, 0)))::DATE - 1 AS load_day
    FROM (SELECT source FROM event_log UNION SELECT source FROM probes UNION SELECT source FROM source_settings)
    LEFT JOIN source_settings USING (source)
),

-- The change history.
changes AS (
    SELECT *, event_time::DATE AS event_day FROM log WHERE event = 'Данные.Изменение' AND data_presentation <> ''
),
logins AS (SELECT * FROM log WHERE event = 'Сеанс.Аутентификация' AND data <> ''),
personal_logins AS (
    SELECT *, lower(trim(data, ' ')) AS user_ad FROM logins WHERE trim(data, ' ') <> '' AND user_name <> ''
),
identities AS (
    SELECT source, user_name, event_time::DATE AS event_day, data AS user_ad FROM logins
    UNION
    SELECT source, user_name, event_time::DATE + 1, data FROM logins
),
attributed AS (
    SELECT id, event_time, user_name, coalesce(user_ad, '') AS user_ad, computer, application, connection_id,
        event, metadata, data_presentation, session_id, source, strftime(event_time, '%Y%m')::INT AS event_month
    FROM changes LEFT JOIN identities USING (source, user_name, event_day)
),
unloaded AS (
    SELECT a.* FROM attributed a ANTI JOIN history h ON h.source = a.source AND h.event_time::DATE = a.event_time::DATE
),
nightly AS (SELECT unloaded.* FROM unloaded JOIN settings USING (source) WHERE event_time::DATE = load_day),
history_changes AS (
    SELECT source, id, event_time, user_name, metadata, data_presentation,
        strftime(event_time, '%Y%m')::INT AS event_month,
        coalesce(list_sort(list(DISTINCT user_ad) FILTER (user_ad <> '')), []) AS identities
    FROM history GROUP BY ALL
),

-- File names, borders and cutoffs.
dated_names AS (
    SELECT * FROM (
        SELECT file_name, try_strptime(left(file_name, 12), '%Y%m%d%H%M') AS segment_time
        FROM (
            SELECT file_name FROM event_log
            UNION SELECT file_name FROM segment_files
            UNION SELECT max_file_name FROM probes
        )
        WHERE regexp_full_match(file_name, '[0-9]{12}[^.]*[.]lg[px][^.]*')
    ) WHERE strftime(segment_time, '%Y%m%d%H%M') = left(file_name, 12)
),
borders AS (
    SELECT source, max_file_name, segment_time AS border
    FROM (SELECT source, max(file_name) AS max_file_name FROM log GROUP BY source)
    LEFT JOIN dated_names ON file_name = max_file_name
),
cutoffs AS (
    SELECT borders.*,
        CASE WHEN depth_days > 0 THEN strftime(border::DATE - depth_days, '%Y%m%d') || '230000.lgp' END AS cutoff
    FROM borders JOIN settings USING (source)
),
segments AS (
    SELECT f.source, f.file_name, segment_time, border, f.content, sidecar.file_name AS sidecar_name,
        sidecar.content AS sidecar_content, shared.file_name AS shared_name, shared.source IS NULL AS blocked,
        f.source || '_' || left(f.file_name, -4) || '.zip' AS archive_name,
        max(segment_time) OVER (PARTITION BY f.source) AS newest_segment
    FROM segment_files f
    JOIN dated_names d ON d.file_name = f.file_name AND ends_with(f.file_name, '.lgp')
    LEFT JOIN borders b ON b.source = f.source
    LEFT JOIN segment_files sidecar ON sidecar.source = f.source AND sidecar.file_name = left(f.file_name, -4) || '.lgx'
    LEFT JOIN segment_files shared ON shared.source = f.source AND shared.file_name = '1Cv8.lgf'
),

-- Probes.
border_moves AS (
    SELECT source, probe_time, segment_time AS border, lag(segment_time) OVER in_order AS previous_border
    FROM polls LEFT JOIN dated_names ON file_name = max_file_name
    WHERE up
    WINDOW in_order AS (PARTITION BY source ORDER BY probe_time)
    QUALIFY row_number() OVER in_order = 1 OR border IS DISTINCT FROM previous_border
),
outages AS (
    SELECT source, min(probe_time) AS started_at, ended_at, coalesce(ended_at, max(probe_time)) AS known_until,
        count(*) AS failed_probes, first(status ORDER BY probe_time) AS first_status
    FROM (
        SELECT *, min(probe_time) FILTER (up) OVER (PARTITION BY source ORDER BY probe_time DESC) AS ended_at FROM polls
    )
    WHERE NOT up GROUP BY source, ended_at
),
answers AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY source, started_at ORDER BY probe_time) AS probe_no
    FROM (
        SELECT *, max(probe_time) FILTER (is_fresh) OVER (PARTITION BY source ORDER BY probe_time) AS started_at
        FROM (
            SELECT source, probe_time, latest_event_time, row_number() OVER in_order = 1
                OR latest_event_time IS DISTINCT FROM lag(latest_event_time) OVER in_order AS is_fresh
            FROM polls WHERE up WINDOW in_order AS (PARTITION BY source ORDER BY probe_time)
        )
    )
),
policies AS MATERIALIZED (SELECT source, wait_s, max_restarts FROM settings),
decisions (source, started_at, probe_no, probe_time, label, restarts, since) AS (
    SELECT source, started_at, probe_no, probe_time, 'FRESH', 0, probe_time FROM answers WHERE probe_no = 1
    UNION ALL
    SELECT a.source, a.started_at, a.probe_no, a.probe_time,
        CASE
            WHEN d.label IN ('FRESH', 'RESTART') THEN 'WAIT_START'
            WHEN date_diff('second', d.since, a.probe_time) < wait_s THEN 'WAITING'
            WHEN d.restarts < max_restarts THEN 'RESTART'
            WHEN d.label NOT IN ('STALLED', 'ESCALATE') THEN 'STALLED'
            ELSE 'ESCALATE'
        END AS next_label,
        d.restarts + (next_label = 'RESTART')::INT,
        CASE WHEN next_label = 'WAIT_START' THEN a.probe_time ELSE d.since END
    FROM decisions d
    JOIN answers a ON a.source = d.source AND a.started_at = d.started_at AND a.probe_no = d.probe_no + 1
    JOIN policies p ON p.source = a.source
),
probe_labels AS (
    SELECT source, probe_time,
        if(d.label = 'FRESH' AND lag(d.label) OVER in_order IN ('STALLED', 'ESCALATE'), 'RECOVERED', d.label) AS label,
        restarts
    FROM decisions d WINDOW in_order AS (PARTITION BY source ORDER BY probe_time)
),
pauses AS (
    SELECT source, started_at, any_value(latest_event_time) AS stuck_at, max(restarts)::BIGINT AS restarts,
        count(*) FILTER (label = 'ESCALATE') AS escalations, min(probe_time) FILTER (label = 'STALLED') AS alerted_at,
        lead(started_at) OVER (PARTITION BY source ORDER BY started_at) AS ended_at, max(probe_time) AS last_probe
    FROM decisions JOIN answers USING (source, started_at, probe_time) GROUP BY source, started_at
),
stalled AS (SELECT source FROM pauses WHERE ended_at IS NULL AND alerted_at IS NOT NULL),

-- Exporter lines.
accepted_lines AS (
    SELECT line_id, try_cast(j ->> 'Id' AS BIGINT) AS id, source,
        try_strptime(j ->> 'DateTime', '%Y-%m-%d %H:%M:%S') AS event_time, coalesce(j ->> 'User', '') AS user_name,
        coalesce(j ->> 'Computer', '') AS computer, coalesce(j ->> 'Application', '') AS application,
        coalesce(try_cast(regexp_extract(j ->> 'Connection', '^-?[0-9]+$') AS BIGINT), 0) AS connection_id,
        coalesce(j ->> 'Event', '') AS event, coalesce(j ->> 'Metadata', '') AS metadata,
        coalesce(j ->> 'Data', '') AS data, coalesce(j ->> 'DataPresentation', '') AS data_presentation,
        coalesce(try_cast(regexp_extract(j ->> 'Session', '^-?[0-9]+$') AS BIGINT), 0) AS session_id,
        coalesce(j ->> 'FileName', '') AS file_name, coalesce(j ->> 'Severity', '') AS severity,
        try_cast(regexp_extract(j ->> 'TransactionId', '^-?[0-9]+$') AS BIGINT) AS transaction_id,
        coalesce(j ->> 'Remark', '') AS remark, make_timestamp(epoch_us(received_at)) AS ingested_at
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS j FROM export_lines)
    WHERE regexp_full_match(j ->> 'Id', '-?[0-9]+') AND id IS NOT NULL
        AND strftime(event_time, '%Y-%m-%d %H:%M:%S') = (j ->> 'DateTime')
)
