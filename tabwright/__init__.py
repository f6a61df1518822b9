"""tabwright: everyday table work on Spark DataFrames.

Relational reporting, table changes with data-quality rules and audit
trails, cleaning and profiling, text and date handling, statistics and
per-key sequence analytics, plus streaming forms of the change-driven
jobs. Everything is a plain function over DataFrames or Columns, so
Catalyst plans the work and Spark distributes it.

Subpackages:

- ``sources``: reading the raw tables and file formats.
- ``functions``: Column expressions for text, dates and numbers.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: the named report and change jobs over the raw tables.
- ``streaming``: continuous forms of the change-driven jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
