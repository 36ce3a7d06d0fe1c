"""DuckDB SQL for the expected output of the ``ballots`` streams once all input is processed."""

from rollscore.plans.shared_sql import (
    BAND,
    LATEST_BALLOTS_CTE,
    LATEST_RECORDS_CTE,
    SCORED_CTE,
    TODAY,
    is_vote,
)

_IS_VOTE = is_vote("vote_code")

STREAM_VOTER_HISTORY = f"""
WITH {LATEST_BALLOTS_CTE}
SELECT voter_id, (count(*) FILTER (vote_code <> 'null'))::INT AS n_recorded,
       coalesce(min(election_date) FILTER (vote_code <> 'null'), {TODAY}) AS effective_reg_date,
       (count(*) FILTER ({_IS_VOTE}))::INT AS n_voted,
       max(election_date) FILTER ({_IS_VOTE}) AS last_voted_on
FROM last_ballots JOIN elections USING (election) GROUP BY voter_id
"""

STREAM_DAILY_BALLOT_RETURNS = f"""
SELECT election, county_id, make_timestamp(epoch_us(cast_at))::DATE AS cast_on,
       count(*) AS records, count(*) FILTER ({_IS_VOTE}) AS votes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(cast_at) > 48 * 3600000000) AS late
FROM (SELECT DISTINCT * FROM ballot_records) JOIN elections USING (election)
WHERE cast_at IS NOT NULL GROUP BY ALL
"""

STREAM_RETURNS_BY_SCORE_BAND = f"""
WITH {SCORED_CTE}, {LATEST_RECORDS_CTE}, {LATEST_BALLOTS_CTE}
SELECT {BAND} AS band, count(*) AS voters, count(*) FILTER ({_IS_VOTE}) AS returned,
       returned / voters AS return_rate
FROM scored SEMI JOIN newest_records USING (record_id)
LEFT JOIN (SELECT * FROM last_ballots WHERE election = 'mun_20250513') USING (voter_id)
GROUP BY band
"""
