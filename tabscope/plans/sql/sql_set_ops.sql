-- Cities with remote staff but no on-site staff.
SELECT city FROM roster WHERE remote AND city IS NOT NULL
EXCEPT
SELECT city FROM roster WHERE NOT remote AND city IS NOT NULL
