"""Estimators and fitted models, with distributed training and scoring on Spark MLlib."""
