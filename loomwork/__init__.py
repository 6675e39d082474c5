"""loomwork: batch analytics jobs on Spark DataFrames.

Four families of jobs, each a plain function over DataFrames:

* keyword rankings over a title catalog (``operators.keywords``),
* customer and product rankings over retail invoice lines (``operators.retail``),
* sentence-scoped TF-IDF cosine search over paper abstracts (``operators.similarity``),
* dense matrix products with result reconciliation (``operators.matrix``).

``sources`` reads and writes the text formats these jobs exchange, ``plans``
wires operators into end-to-end queries over a folder of Parquet tables, and
``streaming`` keeps some of the results current over a stream of new rows.
"""

__version__ = "0.1.0"
