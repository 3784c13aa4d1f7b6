-- Change-feed rows from commit version 1 onward, unchanged.
SELECT * FROM customer_cdc WHERE _commit_version >= 1
