"""Operators for preparing language-model training text at corpus scale.

Nothing else in the library depends on this subpackage.  ``queries`` holds the
runnable jobs ``(spark, base_dir) -> DataFrame``; every other module holds one
operator on DataFrames or a helper that several of them share.
"""
