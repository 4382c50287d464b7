"""Reference SQL (DuckDB dialect) for the enrichment jobs."""


def _score(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN'::DOUBLE "
            f"WHEN {x} = -1 THEN '-Infinity'::DOUBLE WHEN {x} < -1 THEN 'NaN'::DOUBLE "
            f"ELSE 100.0 * ln(1 + {x}) END")


HELLO_NAMES_JOB_SQL = """
SELECT person_id, full_name, length(full_name)::INTEGER AS name_length,
       '''' || full_name || ''' has ' || length(full_name) || ' characters' AS sentence
FROM (SELECT person_id, first_name || ' ' || last_name AS full_name FROM people)
"""

DESCRIBE_CUSTOMER_NAMES_SQL = """
SELECT c_custkey, full_name, length(full_name)::INTEGER AS name_length,
       '''' || full_name || ''' has ' || length(full_name) || ' characters' AS sentence
FROM (SELECT c_custkey, c_name || ' ' || c_mktsegment AS full_name FROM customer)
"""

LOG_SCORE_JOB_SQL = f"SELECT batch_id, pos, x, {_score('x')} AS score FROM score_values"

SCORE_EVENT_VALUES_SQL = f"SELECT event_id AS pos, value AS x, {_score('value')} AS score FROM events"

SCORE_ACCOUNT_BALANCES_SQL = f"SELECT c_custkey, c_acctbal AS x, {_score('c_acctbal')} AS score FROM customer"
