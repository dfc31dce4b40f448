"""Runnable jobs.

Every job takes a ``SparkSession`` and the folder holding the stored tables
(``card_txn_history``, ``card_txn_messages``, ``cardholders``,
``cardholder_updates``, ``txn_reviews``) and returns a DataFrame.  Jobs that
write tables put them in a fresh run folder under the session's
``spark.checkpoint.dir`` and return what they read back.
"""
