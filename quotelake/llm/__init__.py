"""Operations for preparing language-model training data at corpus scale.

Each module holds one operation: a general function over DataFrames or text
columns, and a thin ``run_*`` query of ``(spark, folder)`` that applies it to
a whole table.
"""
