"""Jobs over a data folder: each takes (spark, base_dir) and returns a DataFrame.

A job reads the named tables, composes operators and, where its purpose is to
publish something, writes to a fresh folder under the shared checkpoint dir.
"""
