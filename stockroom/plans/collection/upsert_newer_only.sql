WITH {{feed_reports}},
{{newest_documents}},
{{stored_documents}},
actions AS (
    SELECT _id,
           CASE WHEN old._id IS NULL THEN 'inserted'
                WHEN new._id IS NULL THEN 'kept'
                WHEN strftime(try_strptime(old.last_updated, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                     = old.last_updated
                 AND new.last_updated <= old.last_updated THEN 'skipped'
                ELSE 'replaced' END AS action
    FROM stored_documents AS old FULL JOIN newest_documents AS new USING (_id)
)
SELECT * FROM newest_documents JOIN actions USING (_id) WHERE action IN ('inserted', 'replaced')
UNION ALL
SELECT * FROM stored_documents JOIN actions USING (_id) WHERE action IN ('kept', 'skipped')
