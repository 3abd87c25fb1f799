WITH judged AS (
    SELECT mid, window_end, count(*) FILTER (claimed) AS claimers,
           ['count_only', if(bool_or(claimed AND viewed), NULL, 'claimers'),
            if(bool_and(claimed AND NOT viewed), 'strict', NULL)] AS rules
    FROM window_accounts
    GROUP BY mid, window_end
    HAVING claimers >= 2
), variants AS (
    SELECT rule, unnest([2, 3, 4, 5, 6]) AS min_accounts FROM unnest(['count_only', 'claimers', 'strict']) AS t(rule)
)
SELECT variants.rule, min_accounts, count(mid) AS windows,
       count(DISTINCT (mid, floor(window_end / 60000)::BIGINT)) FILTER (mid IS NOT NULL) AS alerts,
       count(DISTINCT mid) AS devices
FROM variants
LEFT JOIN (SELECT *, unnest(rules) AS rule FROM judged) met ON met.rule = variants.rule AND claimers >= min_accounts
GROUP BY ALL
