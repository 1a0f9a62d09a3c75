"""Operations for preparing large text corpora for language-model training.

Each module holds one operation on DataFrames and a job function taking
``(spark, data_dir)`` that applies it to the corpus tables.
"""
