"""Non-response imputation.

``prepare`` converts both form types into rows with an imputation class. ``ratios`` carries forward
the previous period's rows and applies growth ratios. For units without history, ``civil_defence``
imputes the civil/defence category and ``means`` imputes the values. ``breakdowns`` then splits
imputed and short-form totals into their components.

The steps after ``prepare`` operate on whichever value columns are present, so a job that needs
only spend never ranks or stores the other 49 columns.
"""
