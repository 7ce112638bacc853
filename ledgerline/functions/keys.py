"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*fields: str | Column, delimiter: str = "||") -> Column:
    """Lower-case hex MD5 of the fields as text, joined by ``delimiter``.

    A NULL field is written as the text ``NULL`` before hashing, so the key is never
    NULL (and a NULL collides with the literal text ``NULL``). Values are hashed as
    given: callers pass the untrimmed source text, so ``' C1'`` and ``'C1'`` get
    different keys.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(_as_col(f).cast("string"), F.lit("NULL")) for f in fields]
    return F.md5(F.concat_ws(delimiter, *parts))


def short_key(key: str | Column, source_id: str | Column) -> Column:
    """The surrogate key ``key`` in a form that takes less room in a shuffle.

    A key that is the hash of the row's trimmed ``source_id``, as nearly all are, becomes that id as
    text; one that is the id itself gets a sign before it, and any other stays. Equal keys have equal short forms and different keys have different ones.
    """
    key, source_id = _as_col(key), _as_col(source_id)
    id_text = F.coalesce(source_id, F.lit("NULL"))
    return F.when(key == surrogate_key(source_id), id_text).when(key == id_text, F.concat(F.lit("="), key)).otherwise(key)


def full_key(short: str | Column, source_id: str | Column) -> Column:
    """The surrogate key that ``short_key`` has shortened for the same ``source_id``."""
    short, source_id = _as_col(short), _as_col(source_id)
    id_text = F.coalesce(source_id, F.lit("NULL"))
    return F.when(short == id_text, surrogate_key(source_id)).when(short == F.concat(F.lit("="), id_text), id_text).otherwise(short)
