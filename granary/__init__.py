"""granary: Spark-native analytics for allocation-versus-offtake distribution data.

The package turns wide yearly state reports and a landed district-level feed into
clean panels, planted-anomaly test sets, model-based risk scores and report tables.
Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column``) function so that
Catalyst sees one plan per job and can push filters and prune columns down to the scan.

Layout:
    functions   Column expressions (rounding, safe ratios, keyed randomness, names).
    sources     Declared schemas, readers and sinks.
    operators   DataFrame operators grouped by domain.
    plans       End-to-end jobs and the named queries built from the operators.
    streaming   Structured Streaming versions of the landing and upkeep jobs.
"""

__version__ = "0.1.0"
