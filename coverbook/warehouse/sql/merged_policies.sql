-- The current policies, with the quarter that inserted each and how many later ones replaced it.
-- uses: valid_policies, current_policies
WITH ranked AS (
    SELECT
        policy_id,
        date_trunc('quarter', extract_date)::DATE AS batch,
        dense_rank() OVER (
            PARTITION BY policy_id
            ORDER BY
                update_timestamp DESC NULLS LAST, extract_date DESC NULLS LAST,
                customer_id DESC NULLS LAST, coverage_id DESC NULLS LAST,
                policy_status DESC NULLS LAST, coverage_details DESC NULLS LAST,
                effective_date DESC NULLS LAST, end_date DESC NULLS LAST,
                premium_amount DESC NULLS LAST
        ) AS place
    FROM valid_policies
),
batches AS (
    SELECT
        policy_id,
        batch,
        min(place) < min(min(place)) OVER (
            PARTITION BY policy_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS replaces
    FROM ranked
    GROUP BY policy_id, batch
)
SELECT *
FROM current_policies
JOIN (
    SELECT
        policy_id,
        min(batch) AS inserted_batch,
        (count(*) FILTER (replaces))::INT AS times_replaced
    FROM batches
    GROUP BY policy_id
) USING (policy_id)
