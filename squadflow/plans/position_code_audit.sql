-- Position texts that are not valid codes (NULL included), with line counts and whether trimming and upper-casing fixes them.
WITH codes AS (
    SELECT unnest(['GK', 'CB', 'RCB', 'LCB', 'RB', 'LB', 'RWB', 'LWB', 'CDM', 'LDM', 'RDM', 'CM', 'RCM', 'LCM',
                   'CAM', 'LAM', 'RAM', 'RM', 'LM', 'RWM', 'LWM', 'RW', 'LW', 'CF', 'RF', 'LF', 'ST', 'LS', 'RS']) AS code
)
SELECT position, count(*) AS rows,
       coalesce(upper(trim(position)) IN (SELECT code FROM codes), false) AS fixable
FROM roster_raw
WHERE position IS NULL OR position NOT IN (SELECT code FROM codes)
GROUP BY position
