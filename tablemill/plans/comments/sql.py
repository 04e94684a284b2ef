"""DuckDB reference queries that compute the expected results of the comment jobs.

Each table version is reconstructed as a full snapshot.
"""

_STATES_CTE = """
changes AS (SELECT DISTINCT * FROM survey_changes),
versions AS (SELECT commit_version AS number, max(committed_at) AS time FROM changes GROUP BY 1),
states AS (
    SELECT * FROM (
        SELECT number, changes.* FROM versions JOIN changes ON commit_version <= number
        QUALIFY row_number() OVER (PARTITION BY number, comment_id ORDER BY commit_version DESC) = 1
    ) WHERE change_type <> 'delete'
)"""

COMMENT_VERSION_HISTORY = f"""
WITH {_STATES_CTE}
SELECT commit_version, max(committed_at) AS committed_at, count(*) FILTER (change_type = 'insert') AS inserted,
       count(*) FILTER (change_type = 'update') AS updated, count(*) FILTER (change_type = 'delete') AS deleted,
       (SELECT count(*) FROM states WHERE number = c.commit_version) AS live_rows
FROM changes c GROUP BY commit_version
"""

COMMENTS_AS_OF_TIME = f"""
WITH {_STATES_CTE}
SELECT comment_id, number AS table_version, commit_version AS changed_in, comment_text
FROM states WHERE number = (SELECT max(number) FROM versions WHERE time <= TIMESTAMP '2024-06-10')
"""

COMMENT_VERSION_RETENTION = f"""
WITH {_STATES_CTE},
sizes AS (SELECT number, count(*) AS n, sum(length(comment_text)) AS characters FROM states GROUP BY 1)
SELECT number AS commit_version, time AS committed_at,
       number = max(number) OVER () OR time >= max(time) OVER () - INTERVAL 168 HOUR AS kept,
       CASE WHEN kept THEN coalesce(n, 0) END AS live_rows,
       CASE WHEN kept THEN coalesce(characters, 0)::BIGINT END AS text_length
FROM versions LEFT JOIN sizes USING (number)
"""


def indexed_comments_sql(condition: str = "true") -> str:
    """Build a query for the non-blank comments to index after applying the changes matching ``condition``."""
    return f"""
SELECT comment_id, commit_version, comment_text FROM (
    SELECT * FROM survey_changes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY commit_version DESC) = 1
) WHERE change_type <> 'delete' AND replace(comment_text, ' ', '') <> ''"""


COMMENT_INDEX_ACTIONS = f"""
SELECT comment_id,
       CASE WHEN o.comment_text IS NULL THEN 'add' WHEN n.comment_text IS NULL THEN 'drop'
            WHEN o.comment_text = n.comment_text THEN 'keep' ELSE 'reencode' END AS index_action,
       CASE WHEN index_action <> 'keep' THEN n.comment_text END AS text_to_encode
FROM ({indexed_comments_sql("commit_version <= 40")}) o FULL JOIN ({indexed_comments_sql()}) n USING (comment_id)
"""
