"""End-to-end jobs: each function takes (spark, tables_dir) and returns a DataFrame.

They read the facility tables with :class:`seqdock.sources.tables.Tables` and
compose the operators; nothing is collected to the driver.
"""
