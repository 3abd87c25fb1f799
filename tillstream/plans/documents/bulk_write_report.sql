SELECT bulk_id, outcome, outcome LIKE 'bad%' AS failed, count(*) AS item_count, min(seq) AS first_seq,
       (sum(count(*)) OVER (PARTITION BY bulk_id))::BIGINT AS bulk_size
FROM checked_actions
GROUP BY bulk_id, outcome
