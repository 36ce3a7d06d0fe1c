"""DuckDB reference queries for the jobs in ``turnout``."""

from rollscore.plans.shared_sql import BIRTH_YEAR, SCORED_CTE

_COUNTS = """count(cleaned) AS eligible, count(*) FILTER (cleaned = 1) AS voted,
       voted / nullif(eligible, 0) AS rate"""

ELECTION_RATES_AND_WEIGHTS = f"""
WITH {SCORED_CTE}
SELECT election, held_on AS election_date,
       (row_number() OVER (ORDER BY held_on, election))::INT AS position,
       {_COUNTS}, 1 - rate AS weight,
       CASE WHEN eligible = 0 THEN 'no_eligible_voter' WHEN voted = 0 THEN 'zero_turnout' END
           AS warning
FROM scored_votes GROUP BY election, held_on
"""

COHORT_MAXIMA = f"""
WITH {SCORED_CTE}
SELECT effective_reg_date, count(*) AS records, max(weighted_turnout) AS max_weighted_turnout,
       count(*) FILTER (coalesce(normalized_turnout, 1) = 1) AS records_at_max,
       avg(normalized_turnout) AS mean_score
FROM scored GROUP BY effective_reg_date
"""

VOTE_PATTERN_PROFILES = f"""
WITH {SCORED_CTE},
patterns AS (
    SELECT id, string_agg(coalesce(cleaned::VARCHAR, '-'), '' ORDER BY held_on, election) AS marks
    FROM scored_votes GROUP BY id)
SELECT effective_reg_date, marks AS "pattern", count(*) AS records,
       weighted_turnout, normalized_turnout
FROM scored JOIN patterns USING (id) GROUP BY ALL
"""

TURNOUT_BY_PARTY_AND_BIRTH_DECADE = f"""
WITH {SCORED_CTE}
SELECT election, party, {BIRTH_YEAR}::INT // 10 * 10 AS birth_decade, {_COUNTS}
FROM scored_votes WHERE cleaned IS NOT NULL GROUP BY election, party, birth_decade
"""

COHORT_TURNOUT_BY_ELECTION = f"""
WITH {SCORED_CTE},
looking_ahead AS (
    SELECT *, max(cleaned) OVER (PARTITION BY id ORDER BY held_on DESC) AS then_or_later
    FROM scored_votes)
SELECT effective_reg_date, election, {_COUNTS},
       count(*) FILTER (then_or_later = 1) AS still_active
FROM looking_ahead WHERE cleaned IS NOT NULL AND held_on >= effective_reg_date
GROUP BY effective_reg_date, election
"""

ELECTION_PAIR_TRANSITIONS = f"""
WITH {SCORED_CTE}
SELECT a.election AS first_election, b.election AS second_election,
       count(*) FILTER (a.cleaned = 1 AND b.cleaned = 1) AS voted_both,
       count(*) FILTER (a.cleaned = 1 AND b.cleaned = 0) AS first_only,
       count(*) FILTER (a.cleaned = 0 AND b.cleaned = 1) AS second_only,
       count(*) FILTER (a.cleaned = 0 AND b.cleaned = 0) AS voted_neither,
       voted_both / nullif(voted_both + first_only, 0) AS return_rate
FROM scored_votes a JOIN scored_votes b USING (id)
WHERE a.held_on < b.held_on OR (a.held_on = b.held_on AND a.election < b.election)
GROUP BY a.election, b.election
"""
