SELECT source_file,
       count(*) AS rows_raw,
       count(*) - count(reject_reason) AS rows_clean,
       count(reject_reason) AS rows_rejected,
       count(*) FILTER (reject_reason = 'duplicate') AS duplicates_removed,
       count(*) FILTER (reject_reason = 'bad_date') AS bad_dates_dropped,
       count(*) FILTER (reject_reason = 'corrupt_price') AS corrupt_prices_dropped,
       count(*) FILTER (reject_reason = 'business_rule') AS rule_violations
FROM (${screened_rows})
GROUP BY source_file
