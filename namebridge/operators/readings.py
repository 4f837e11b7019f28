"""Spell names by a caller's table of readings, such as for ideographs, whose sound no rule can derive.

The table may be of any size, since it is only ever joined. Each distinct name offers the stretches that could be a
reading, judging by their first character, and the matches that come back are applied from left to right.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.plans.joins import (
    Measured,
    compute_and_join_per_key,
    materialize_with_size,
)
from namebridge.plans.parallel import run_concurrently
from namebridge.plans.staging import materialize
from namebridge.sources.stages import fingerprint
from namebridge.sources.tables import require_columns
from namebridge.sources.versions import Version

READING_COLUMNS = {"text": "string", "spelling": "string"}

# Matches come by place, the longest first. One that begins inside an applied one is passed over.
_APPLY_MATCHES = """
    aggregate(
        matches,
        named_struct('done', 0, 'read', ''),
        (so_far, next) -> if(
            next.place < so_far.done,
            so_far,
            named_struct(
                'done', next.place + next.length,
                'read', so_far.read || substr(_written, so_far.done + 1, next.place - so_far.done) || next.spelling)),
        so_far -> so_far.read || substr(_written, so_far.done + 1))"""


@dataclass(frozen=True)
class Readings:
    """At each place of a name, also inside words, the longest listed text becomes its spelling.

    Texts match by code point, after names are lowercased and Latin letters have lost their accents. A spelling is not
    read again, and characters without a reading stay. The order of the table does not matter.

    Attributes:
        content: Sums up the table, so that saved stages are reused only for the same readings.
        initials: The ``shortest`` and ``longest`` text per first character, and so at most one row per code point.
    """

    content: str
    table: Measured = field(repr=False, compare=False)
    initials: DataFrame = field(repr=False, compare=False)

    @classmethod
    def of(cls, readings: DataFrame) -> "Readings":
        """Take a table of ``text`` and ``spelling``. Repeated rows count once, and a null spelling removes the text.

        A null or empty text is refused, and so is one with two spellings.
        """
        require_columns(readings.columns, READING_COLUMNS, "The table of readings")
        table = materialize_with_size(
            readings.selectExpr("text", "coalesce(spelling, '') AS spelling").distinct()
        )
        faulty = (
            table.frame.groupBy("text")
            .count()
            .where("count > 1 OR coalesce(text, '') = ''")
        )
        lengths = F.expr("min(length(text)) AS shortest"), F.expr(
            "max(length(text)) AS longest"
        )
        initials = table.frame.groupBy(F.expr("left(text, 1) AS initial")).agg(*lengths)
        refused, content, initials = run_concurrently(
            readings.sparkSession,
            faulty.first,
            lambda: str(fingerprint(table.frame)),
            lambda: materialize(initials),
        )
        if refused:
            raise ValueError(
                f"The text {refused.text!r} of the readings is empty or has several spellings."
            )
        return cls(content, table, initials)

    def spell(self, rows: DataFrame, written: Column, into: str) -> DataFrame:
        """Add the column ``into`` with the reading of a text, null counting as empty. This starts no job."""
        found = compute_and_join_per_key(
            rows.withColumn("_written", F.coalesce(written, F.lit(""))),
            "_written",
            self._read,
        )
        return found.withColumn(into, F.coalesce("_spelt", "_written")).drop(
            "_written", "_spelt"
        )

    def _read(self, names: DataFrame) -> DataFrame:
        """Spell those of some distinct names in which any reading occurs."""
        stretches = (
            names.selectExpr(
                "_written",
                "posexplode(regexp_extract_all(_written, '(?s).', 0)) AS (place, initial)",
            )
            .join(F.broadcast(self.initials), "initial")
            .withColumn("longest", F.expr("least(longest, length(_written) - place)"))
            .where("shortest <= longest")
            .selectExpr(
                "_written", "place", "explode(sequence(shortest, longest)) AS length"
            )
            .withColumn(
                "text", F.expr("coalesce(substr(_written, place + 1, length), '')")
            )
        )
        if self.table.fits_broadcast:
            matches = self.table.join_to(stretches, "text")
        else:
            matches = compute_and_join_per_key(
                stretches, "text", lambda _: self.table.frame
            ).where("spelling IS NOT NULL")
        ordered = F.expr(
            "sort_array(collect_list(struct(place, -length, length, spelling))) AS matches"
        )
        return (
            matches.groupBy("_written")
            .agg(ordered)
            .selectExpr("_written", f"{_APPLY_MATCHES} AS _spelt")
        )

    def write_to(self, version: Version) -> None:
        version.write_table("readings", self.table.frame)
        version.write_table("initials", self.initials)
        version.manifest["readings"] = self.content

    @classmethod
    def read_from(cls, version: Version) -> "Readings | None":
        if "readings" not in version.manifest:
            return None
        return cls(
            version.manifest["readings"],
            version.table("readings"),
            version.table("initials").frame,
        )
