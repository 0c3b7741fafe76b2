"""One-to-one matching of exposed households to controls, and how alike matching made them.

Matching without reuse is sequential: a control that is taken changes what is left for
the next household. Fixed-width blocks of the score keep it parallel. Within a block the
rows are read once in falling order of the score. Exposed rows wait until the next control
below them appears; controls that nobody took wait above, nearest on top. So each row is
handled once, and a block is never held whole.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY

BLOCKS = 128


class _Block:
    """The rows of one block that wait for a partner."""

    def __init__(self) -> None:
        self.exposed: deque[tuple[str, float]] = deque()  # in the order in which they choose
        self.free: list[tuple[float, deque[str]]] = []  # controls above, by score; the nearest last

    def _take_free(self) -> tuple[str, float]:
        score, ids = self.free[-1]
        taken = ids.popleft()
        if not ids:
            self.free.pop()
        return taken, score

    def control(self, household: str, score: float) -> Iterator[tuple]:
        """A control below all waiting rows, which are settled up to the one that takes it."""
        while self.exposed:
            name, own = self.exposed.popleft()
            if self.free:
                above, ids = self.free[-1]
                if (above - own, ids[0], above) < (own - score, household, score):
                    yield name, own, *self._take_free()
                    continue
            yield name, own, household, score
            return
        if self.free and self.free[-1][0] == score:
            self.free[-1][1].append(household)
        else:
            self.free.append((score, deque([household])))

    def finish(self) -> Iterator[tuple]:
        """No control is left below: the waiting rows take those above."""
        while self.exposed and self.free:
            yield *self.exposed.popleft(), *self._take_free()


def match_within_blocks(rows: DataFrame, score: str, treated: str, blocks: int = BLOCKS) -> DataFrame:
    """Pairs of exposed rows and controls: block, both household ids and scores, and their distance.

    ``rows`` has a household, a score in [0, 1] and a 0/1 flag ``treated``. In each block
    exposed rows choose by falling score, ties by household; each takes the nearest control not
    yet taken, ties by household, then score. One task reads a block, sorted by Spark; it holds
    only rows without a partner so far.
    """
    block = F.least(F.floor(F.col(score) * blocks), F.lit(blocks - 1)).cast("int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting = None, _Block()

        def out(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 5
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.float64(), pa.string(), pa.float64()))],
                                   ["block", "exposed_household_id", "exposed_score", "control_household_id", "control_score"])

        for batch in batches:
            found = []
            for b, s, is_treated, household in zip(*(c.to_pylist() for c in batch.columns)):
                if b != at:
                    found += [(at, *pair) for pair in waiting.finish()]
                    at, waiting = b, _Block()
                if is_treated:
                    waiting.exposed.append((household, s))
                else:
                    found += [(b, *pair) for pair in waiting.control(household, s)]
            yield out(found)
        yield out([(at, *pair) for pair in waiting.finish()])

    # controls follow exposed rows of the same score, which can so take them
    ordered = (rows.select(block.alias("block"), F.col(score).alias("score"), (F.col(treated) == 1).alias("treated"), F.col(KEY))
               .repartition("block").sortWithinPartitions("block", F.desc("score"), F.desc("treated"), KEY))
    pairs = ordered.mapInArrow(run, "block int, exposed_household_id string, exposed_score double, control_household_id string, control_score double")
    return pairs.withColumn("distance", F.abs(F.col("exposed_score") - F.col("control_score")))


def balance(rows: DataFrame, pairs: DataFrame, attributes: Sequence[str], score: str, treated: str) -> DataFrame:
    """Per attribute: means of both groups before and after matching, and their standardised differences.

    ``pairs`` holds the matched exposed rows with their attributes, and the control's
    ``control_id`` and ``control_score``. A control counts once per pair; rows that share its household and
    score stand for it by their mean. NULL values are left out of every mean.
    """
    groups = {"exposed": F.col(treated) == 1, "unexposed": F.col(treated) == 0}
    before = rows.agg(*[f(F.when(of, F.col(a).cast("double"))).alias(f"{a}_{g}_{name}")
                        for a in attributes for g, of in groups.items() for name, f in (("mean", F.avg), ("variance", F.var_samp))])
    exposed = pairs.agg(*[F.avg(a).alias(f"{a}_matched_mean") for a in attributes])
    used = pairs.groupBy("control_id", "control_score").agg(F.count(F.lit(1)).alias("n"))
    controls = (rows.where(groups["unexposed"]).groupBy(F.col(KEY).alias("control_id"), F.col(score).alias("control_score"))
                .agg(*[F.avg(a).alias(a) for a in attributes]))
    control = used.join(controls, ["control_id", "control_score"]).agg(*[
        (F.sum(F.col(a) * F.col("n")) / F.sum(F.when(F.col(a).isNotNull(), F.col("n")))).alias(f"{a}_control_mean") for a in attributes])

    def row(a: str) -> F.Column:
        e, u = F.col(f"{a}_exposed_mean"), F.col(f"{a}_unexposed_mean")
        return F.struct(F.lit(a).alias("attribute"), e.alias("exposed_mean"), u.alias("unexposed_mean"),
                        exposed.select(f"{a}_matched_mean").scalar().alias("matched_exposed_mean"),
                        control.select(f"{a}_control_mean").scalar().alias("control_mean"),
                        F.sqrt((F.col(f"{a}_exposed_variance") + F.col(f"{a}_unexposed_variance")) / 2).alias("spread"))

    spread = F.when(F.col("spread") > 0, F.col("spread"))
    return before.select(F.inline(F.array(*map(row, attributes)))).withColumns({
        "difference_before": (F.col("exposed_mean") - F.col("unexposed_mean")) / spread,
        "difference_after": (F.col("matched_exposed_mean") - F.col("control_mean")) / spread})
