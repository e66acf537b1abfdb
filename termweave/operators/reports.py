"""Index statistics report, formatted as text and sorted for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termweave.functions.names import label
from termweave.functions.weights import format_decimal, format_int_or_decimal
from termweave.operators.index import Index
from termweave.operators.ranking import natural_order
from termweave.scaling import sort_rows


def statistics_report(index: Index) -> dict[str, DataFrame]:
    """Return ``weights``, ``terms`` and ``documents`` tables, sorted by term, then natural order.

    The weights are sparse: there is no row for a term that does not occur in a document.
    """
    doc_order = natural_order(index.counts)
    doc_cols = ["doc_id", label("doc_id").alias("label")]
    formatted = {
        c: format_decimal(c).alias(c) for c in ("idf", "tf_idf", "doc_length", "weight")
    }
    log_tf = format_int_or_decimal(col("log_tf")).alias("log_tf")
    weights = index.weights.select(
        "term", *doc_cols, "tf", "df", log_tf, *formatted.values()
    )
    documents = index.documents.frame.select(*doc_cols, formatted["doc_length"])
    return {
        "weights": sort_rows(weights, ["term", *doc_order]),
        "terms": index.terms.frame.select("term", "df", formatted["idf"]).orderBy(
            "term"
        ),
        "documents": sort_rows(documents, doc_order),
    }
