-- The eight info fields of each run's latest snapshot.
SELECT run_id, experiment_id AS run_experiment_id, artifact_uri AS run_artifact_uri, run_name,
       status AS run_status, user_id AS run_user_id, start_time AS run_start_time,
       end_time AS run_end_time, lifecycle_stage AS run_lifecycle_stage
FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
