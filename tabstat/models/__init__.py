"""Models fitted on Spark with full passes over the data.

Each ``fit_...`` function returns an immutable model, or None if no finite, unique fit exists. A model's
``transform`` adds its predictions to any DataFrame that has the same input columns.
"""
