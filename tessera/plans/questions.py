"""Questions put as SQL text over the school register, with functions of the caller's own.

A question sees the views ``Student``, ``Course``, ``Teacher`` and ``Score``.  Each
question runs in a session of its own that shares the caller's cluster and settings,
so neither its views nor its functions show up anywhere else.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ROWS_PER_TASK, partitions_for
from tessera.sources.tables import Tables

VIEWS = {"Student": "students", "Course": "courses", "Teacher": "teachers", "Score": "scores"}

ALWAYS_ABOVE_AVERAGE = """
WITH CourseAverage AS (SELECT cid, avg(score) AS average FROM Score GROUP BY cid),
     Judged AS (
       SELECT Score.sid, Score.cid, Score.score > CourseAverage.average AS above
       FROM Score, CourseAverage
       WHERE Score.cid = CourseAverage.cid AND Score.score IS NOT NULL),
     Best AS (SELECT sid, count(DISTINCT cid) AS courses FROM Judged GROUP BY sid HAVING every(above))
SELECT Student.sid, Student.sname, Best.courses
FROM Student, Best
WHERE Student.sid = Best.sid
"""

#: The same over the tables' own names.
ALWAYS_ABOVE_AVERAGE_SQL = """
SELECT st.sid, st.sname, count(DISTINCT s.cid) AS courses
FROM students st JOIN scores s ON s.sid = st.sid
JOIN (SELECT cid, avg(score) AS average FROM scores GROUP BY cid) a ON a.cid = s.cid
WHERE s.score IS NOT NULL
GROUP BY st.sid, st.sname HAVING min(CASE WHEN s.score > a.average THEN 1 ELSE 0 END) = 1
"""

CLEAN_NAMES = "SELECT sid, sname, clean(sname) AS clean_name FROM Student"


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings but without its views and functions."""
    own = spark.newSession()
    for setting in spark.sql("SET").collect():
        if spark.conf.isModifiable(setting.key):
            own.conf.set(setting.key, setting.value)
    return own


def spread(table: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``table``, dealt over more tasks if it is large.

    Columns of few values pack millions of rows into one part of a file, and whoever
    groups them would hold them all at once.
    """
    rows = table.count()
    if rows <= per_task:
        return table
    return table.repartition(partitions_for(table.sparkSession, rows, per_task), *[F.col(f"`{c}`") for c in table.columns])


def answer(
    spark: SparkSession,
    folder: str,
    question: str = ALWAYS_ABOVE_AVERAGE,
    functions: Mapping[str, Callable] | None = None,
) -> DataFrame:
    """The answer to any SQL text over the register; by default, the students who beat
    the average in every course that they have scores in.

    ``functions`` maps names that the text may call to functions made with
    ``pandas_udf``, ``arrow_udf`` or ``udf``.  The DataFrame belongs to the question's
    own session.
    """
    own = own_session(spark)
    tables = Tables(own, folder)
    own.conf.set("spark.sql.shuffle.partitions", partitions_for(own, tables.scores.count()))
    for view, table in VIEWS.items():
        spread(getattr(tables, table)).createOrReplaceTempView(view)
    for name, function in (functions or {}).items():
        own.udf.register(name, function)
    return own.sql(question)


#: Characters with the Unicode property White_Space.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(f"[{_WHITE_SPACE}]+")
_SYMBOLS = {"Sm", "Sc", "Sk", "So", "Cc", "Cf"}


def clean_name(name: str | None) -> str | None:
    """A name in compatibility form, without symbols and control characters, and with
    single spaces between its parts only."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    kept = (c for c in text if _BLANKS.match(c) or unicodedata.category(c) not in _SYMBOLS)
    return _BLANKS.sub(" ", "".join(kept)).strip(" ")


def clean_student_names(
    spark: SparkSession, folder: str, question: str = CLEAN_NAMES, name: str = "clean", function: Callable = clean_name
) -> DataFrame:
    """The answer to SQL text that calls a caller's function from text to text.

    The function gets single values, nulls as None; they travel in Arrow batches.
    """

    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([function(None if pd.isna(v) else v) for v in values], dtype=object)

    return answer(spark, folder, question, {name: F.pandas_udf(apply, "string")})
