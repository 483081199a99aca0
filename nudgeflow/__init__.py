"""nudgeflow: behavioural telemetry analytics on Apache Spark.

The package turns raw phone-usage telemetry into cleaned, time-ordered series,
cuts them into sliding row-count windows whose size follows each user's
sampling rate, derives six engagement features and a heuristic compulsive-use
label per window, trains and evaluates window classifiers, and picks
personalised nudges from age cohorts, interaction history and tabular
Q-learning policies.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and executors run it; Python workers are
used only where a computation is inherently sequential (Q-learning replay) or
numeric (recurrent-network scoring).

Layout:

* ``sources``   - readers, writers and table stores
* ``functions`` - column expressions and distributed building blocks
* ``operators`` - the analytics operators
* ``plans``     - end-to-end jobs that compose operators over a table folder
* ``streaming`` - Structured Streaming versions of the ingest and update jobs
"""

__version__ = "0.1.0"
