"""Jobs over the project's tables. Every job is a function ``(spark, tables_dir)``
returning a DataFrame; ``build_*`` functions take DataFrames so jobs compose."""
