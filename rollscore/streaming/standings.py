"""Track each voter's score band and latest ballot in keyed state and emit per-band deltas."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollscore.runtime import register_pickle_by_value
from rollscore.sources.folders import create_file_stream_reader, escape_glob
from rollscore.sources.published import PublishedTable

# Hash voters into state buckets of about this size to amortize the Python call overhead.
# Each ballot touches at most one bucket, regardless of the size of the roll.
VOTERS_PER_STATE_KEY = 512
BAND_TOTALS_SCHEMA = "band int, voters bigint, returned bigint"

# Sentinels that sort before any valid band and any ballot timestamp, respectively.
_NOT_ON_ROLL = -2
_NO_BALLOT = -(2**62)

register_pickle_by_value(__name__)


def compute_band_deltas(votes: DataFrame, bands: PublishedTable) -> DataFrame:
    """Return a stream of per-batch deltas to each band's ``voters`` and ``returned`` counts.

    ``votes`` is a stream of one election's ballot records with a ``voted`` column. The ``bands``
    table is read once, as a second streaming source. Corrections produce negative deltas.
    """
    bands_df = bands.read()
    reader = create_file_stream_reader(votes.sparkSession, None).schema(bands_df.schema)
    registered_voters = reader.parquet(escape_glob(bands.folder())).selectExpr(
        "voter_id",
        "band",
        f"{_NO_BALLOT} AS received",
        "0L AS ballot_id",
        "false AS voted",
    )
    ballots = votes.selectExpr(
        "voter_id",
        f"{_NOT_ON_ROLL} AS band",
        "unix_micros(received_at) AS received",
        "ballot_id",
        "voted",
    )
    num_buckets = bands_df.count() // VOTERS_PER_STATE_KEY + 1
    return (
        ballots.mapInPandas(_pre_aggregate, ballots.schema)
        .unionByName(registered_voters)
        .withColumn("entry", pmod(xxhash64("voter_id"), lit(num_buckets)))
        .groupBy("entry")
        .applyInPandasWithState(
            _update_state,
            BAND_TOTALS_SCHEMA,
            "voters binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _pre_aggregate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_reduce_by_voter, frames)


def _update_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    voters = None
    if state.exists:
        voters = pa.ipc.deserialize_pandas(state.get[0])
        yield _totals(voters, sign=-1)
    for frame in frames:
        voters = _reduce_by_voter(pd.concat([voters, frame]))
    state.update((pa.ipc.serialize_pandas(voters).to_pybytes(),))
    yield _totals(voters, sign=1)


def _reduce_by_voter(rows: pd.DataFrame) -> pd.DataFrame:
    """Aggregate to one row per voter with their band and latest ballot."""
    by_voter = rows.sort_values(["received", "ballot_id"]).groupby(
        "voter_id", as_index=False
    )
    return by_voter.agg(
        {"band": "max", "received": "last", "ballot_id": "last", "voted": "last"}
    )


def _totals(voters: pd.DataFrame, sign: int) -> pd.DataFrame:
    by_band = voters[voters["band"] != _NOT_ON_ROLL].groupby("band")["voted"]
    return (sign * by_band.agg(voters="size", returned="sum")).reset_index()
