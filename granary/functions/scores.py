"""Label scores, sentiment classes and renderers as ``Column -> Column`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric score of each crowd sentiment label (neutral sits at 2.5).
LABEL_SCORES = {"negative": 1.0, "neutral": 2.5, "positive": 5.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_labels(label: Column | str, mapping: dict[str, float] | None = None) -> Column:
    """Map label names to scores; a plain decimal number gives its value, anything else null."""
    mapping = LABEL_SCORES if mapping is None else mapping
    lab = _col(label)
    expr = None
    for name, value in mapping.items():
        expr = (F.when(lab == name, F.lit(float(value))) if expr is None
                else expr.when(lab == name, F.lit(float(value))))
    numeric = F.when(lab.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), lab.try_cast("double"))
    return numeric if expr is None else expr.otherwise(numeric)


def sentiment_bucket(cls: Column | str) -> Column:
    """Five sentiment classes onto the 0/3/5 scale: 0-1 -> 0, 2 -> 3, 3-4 -> 5, else null."""
    c = _col(cls)
    return (F.when(c.isin(0, 1), F.lit(0))
            .when(c == 2, F.lit(3))
            .when(c.isin(3, 4), F.lit(5)))


def lexicon_class(score: Column | str) -> Column:
    """Sentence class 0-4 from a lexicon score: 2 plus the score clamped to [-2, 2]."""
    s = _col(score)
    return F.lit(2) + F.least(F.lit(2), F.greatest(F.lit(-2), s))


def format_itemset(items: Column | str) -> Column:
    """Render an item array as ``[a,b]``, items sorted ascending."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(_col(items)), ","), F.lit("]"))


def format_rule(antecedent: Column | str, consequent: Column | str) -> Column:
    """Render a rule as ``[a,b]=>[c]``."""
    return F.concat(format_itemset(antecedent), F.lit("=>"), format_itemset(consequent))


def list_message(values: Column | str) -> Column:
    """Render an int array as ``List(5, 0, 3)``; an empty array gives ``List()``."""
    return F.concat(F.lit("List("), F.array_join(F.transform(_col(values), lambda v: v.cast("string")), ", "),
                    F.lit(")"))
