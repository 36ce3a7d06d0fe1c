"""Turnout scores for voter rolls of any size, on Spark."""

from rollscore.config import RunConfig
from rollscore.elections import Calendar, Election
from rollscore.errors import RunRefused
from rollscore.functions.dates import DateFormat
from rollscore.operators.checks import Audit, audit
from rollscore.operators.imputation import impute_rates, impute_scores
from rollscore.operators.scoring import Grouping, ScoreModel, score, score_sheet
from rollscore.plans.run_batches import RunOptions
from rollscore.plans.runs import score_run
from rollscore.sources.published import PublishedTable
from rollscore.spec import ScoringSpec

__all__ = [
    "Audit",
    "Calendar",
    "DateFormat",
    "Election",
    "Grouping",
    "PublishedTable",
    "RunConfig",
    "RunOptions",
    "RunRefused",
    "ScoreModel",
    "ScoringSpec",
    "audit",
    "impute_rates",
    "impute_scores",
    "score",
    "score_run",
    "score_sheet",
]
