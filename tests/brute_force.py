"""Row-by-row Python reference implementation of scoring, used to verify the Spark jobs."""

from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from pathlib import Path
from statistics import mean, variance

import numpy as np
import pyarrow.parquet as pq

from rollscore.sources.warehouse import ROLL

MISSING = (None, "null")


def parse_date(text, pattern):
    """Parse a date with ``strptime``, but reject extra spaces and non-ASCII digits."""
    if text is None or not text.isascii() or text.count(" ") != pattern.count(" "):
        return None
    try:
        return datetime.strptime(text, pattern).date()
    except ValueError:
        return None


def score(rows, spec=ROLL):
    """Return the rows with ``cohort``, ``votes``, counts, and weighted and normalized turnout."""
    voters = [{**row, **_summarize_history(row, spec)} for row in rows]
    weights = []
    for election_votes in zip(*(voter["votes"] for voter in voters)):
        eligible_votes = [vote for vote in election_votes if vote is not None]
        weights.append(
            1 - sum(eligible_votes) / len(eligible_votes) if eligible_votes else 0
        )
    maxima = defaultdict(float)
    for voter in voters:
        weighted_sum = sum(
            weight for weight, vote in zip(weights, voter["votes"]) if vote
        )
        voter["weighted_turnout"] = float(np.float32(weighted_sum))
        maxima[voter["cohort"]] = max(
            maxima[voter["cohort"]], voter["weighted_turnout"]
        )
    for voter in voters:
        cohort_max = maxima[voter["cohort"]]
        voter["normalized_turnout"] = (
            voter["weighted_turnout"] / cohort_max if cohort_max else None
        )
    return voters


def impute(scored):
    """Yield scored rows with a turnout rate, imputed if eligible for fewer than six elections."""
    established = [row for row in scored if row["n_eligible"] >= 6]
    priors = {
        party: _estimate_prior([row for row in established if row["party"] == party])
        or _estimate_prior(established)
        for party in {row["party"] for row in scored}
    }
    for row in scored:
        is_recent = row["n_eligible"] < 6
        rate = None
        if prior := priors[row["party"]] if is_recent else (0, 0):
            prior_mean, strength = prior
            rate = float(
                (prior_mean * strength + row["n_voted"])
                / (strength + row["n_eligible"])
            )
        source = "imputed" if is_recent else "observed"
        yield {**row, "imputed_turnout_rate": rate, "score_source": source}


def read_table_rows(data_dir, name):
    """Return all rows of a warehouse table."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def score_records_by_id(data_dir):
    """Return the scored rows of a warehouse's voter file, keyed by record ID."""
    return {
        row["record_id"]: row for row in score(read_table_rows(data_dir, "voter_file"))
    }


def compute_auc(values, labels):
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as 0.5."""
    values, labels = np.array(values, float), np.array(labels, bool)
    mean_signs = [np.sign(value - values[~labels]).mean() for value in values[labels]]
    return (np.mean(mean_signs) + 1) / 2


def _summarize_history(row, spec):
    pattern = spec.reg_date_format.pattern
    recorded = [e.held_on for e in spec.calendar if row.get(e.name) not in MISSING]
    cohort = min(recorded, default=spec.today).strftime(pattern)
    reg_date = row[spec.reg_date_column]
    start_dates = [
        parse_date(t, pattern)
        for t in (cohort, str(spec.today) if reg_date in MISSING else reg_date)
    ]
    eligible = (
        []
        if None in start_dates
        else [e for e in spec.calendar if e.held_on >= min(start_dates)]
    )
    voted = [e for e in eligible if row.get(e.name) in spec.voted_values]
    votes = [int(e in voted) if e in eligible else None for e in spec.calendar]
    return {
        "cohort": cohort,
        "votes": votes,
        "n_eligible": len(eligible),
        "n_voted": len(voted),
    }


def _estimate_prior(rows):
    rates = [Fraction(row["n_voted"], row["n_eligible"]) for row in rows]
    if len(set(rates)) < 2:
        return None
    strength = mean(rates) * (1 - mean(rates)) / variance(rates) - 1
    return (mean(rates), strength) if strength > 0 else None
