"""Jobs: each reads a folder of tables, runs the operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the production settings of the board (window, cutoff rule, instants).
Jobs that publish tables write them into a fresh :class:`~tickboard.sources.store.TickStore`
under the session's checkpoint folder and return what they wrote, read back.
"""
