-- The item versions of a warehouse that gained three item columns on 2024-04-10, and their stays.
WITH stays AS (SELECT work_item_id, first_loaded_at FROM {{published_stays}}),
added AS (
    SELECT work_item_id, loaded_at, assigned_to, subject, days_paused_for
    FROM {{item_snapshots}}
    WHERE loaded_at >= '2024-04-10'
), staged AS (
    SELECT DISTINCT
        *,
        row(
            start_date, target_date, completed_date, sla, lower(rtrim(priority, ' ')), assigned_to
        ) AS tracked,
        lower(rtrim(subject, ' ')) AS wording
    FROM {{stage_work_item}}
    SEMI JOIN {{item_snapshots}} USING (work_item_id, loaded_at)
    SEMI JOIN {{ready_batches}} USING (loaded_at)
    LEFT JOIN added USING (work_item_id, loaded_at)
), marked AS (
    SELECT
        *,
        tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens,
        wording IS DISTINCT FROM lag(wording) OVER in_order AS overwrites
    FROM staged
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY loaded_at)
), versions AS (
    SELECT
        row_number() OVER (ORDER BY loaded_at, work_item_id) AS work_item_sk,
        work_item_id, start_date, target_date, completed_date, sla, priority, assigned_to,
        (
            SELECT later.subject FROM marked AS later
            WHERE later.work_item_id = marked.work_item_id
                AND (later.overwrites OR later.loaded_at = marked.loaded_at)
            ORDER BY later.loaded_at DESC LIMIT 1
        ) AS subject,
        days_paused_for,
        loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY work_item_id ORDER BY loaded_at) AS valid_to,
        valid_to IS NULL AS current_flag
    FROM marked
    WHERE opens
), linked AS (
    SELECT work_item_sk, count(*) AS stays
    FROM stays
    ASOF JOIN versions ON versions.work_item_id = stays.work_item_id AND first_loaded_at >= valid_from
    GROUP BY ALL
)
SELECT versions.*, coalesce(stays, 0) AS stay_count FROM versions LEFT JOIN linked USING (work_item_sk)
