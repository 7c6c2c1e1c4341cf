"""The field-label rule: how an API field label names a table column.

A label becomes a column name by lower-casing it, dropping accents, turning
each run of characters other than a-z and 0-9 into ``_`` and trimming ``_``
from both ends. ``Tempo de resposta (primeiro agente)`` becomes
``tempo_de_resposta_primeiro_agente`` and ``Data/Hora`` becomes ``data_hora``.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented letters and their plain letters, derived from Unicode.

    Covers every code point from U+00C0 to U+1EFF whose canonical
    decomposition is one ASCII letter followed by combining marks.
    """
    accented, plain = [], []
    for cp in range(0x00C0, 0x1F00):
        ch = chr(cp)
        base = "".join(
            c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c)
        )
        if base != ch and len(base) == 1 and base.isascii() and base.isalpha():
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accent_table()


def label_to_name(label: Column) -> Column:
    """Column expression applying the label rule to a string column."""
    lowered = F.lower(label)
    unaccented = F.regexp_replace(F.translate(lowered, ACCENTED, PLAIN), r"\p{M}+", "")
    joined = F.regexp_replace(unaccented, "[^a-z0-9]+", "_")
    return F.regexp_replace(joined, "^_+|_+$", "")


def label_to_name_py(label: str) -> str:
    """The label rule in plain Python, for checks and for naming literals."""
    text = unicodedata.normalize("NFD", label.lower())
    text = "".join(c for c in text if not unicodedata.combining(c))
    text = re.sub("[^a-z0-9]+", "_", text)
    return text.strip("_")

