WITH RECURSIVE holdings AS (
    SELECT DISTINCT transaction_id, source_file FROM fact_txns
), links AS (
    SELECT DISTINCT a.source_file AS one, b.source_file AS other
    FROM holdings AS a JOIN holdings AS b USING (transaction_id)
    WHERE a.source_file != b.source_file
), reach (source_file, reached) AS (
    SELECT DISTINCT source_file, source_file FROM holdings
    UNION
    SELECT source_file, other FROM reach JOIN links ON one = reached
)
SELECT source_file, min(reached) AS group_file, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = source_file) AS linked_files
FROM reach
GROUP BY source_file
