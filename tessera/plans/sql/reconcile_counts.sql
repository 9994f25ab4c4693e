-- Rows and distinct keys per table, plus acknowledged offsets.
SELECT 'intake_messages' AS table_name, count(*) AS rows, count(DISTINCT record_id) AS distinct_keys FROM intake_messages
UNION ALL SELECT 'audit_history', count(*), count(DISTINCT record_id) FROM audit_history
UNION ALL SELECT 'patient_registry', count(*), count(DISTINCT (name, dob)) FROM patient_registry
UNION ALL SELECT 'public_records', count(*), count(DISTINCT patient_id) FROM public_records
UNION ALL SELECT 'producer_acks', count(*), count(DISTINCT send_id) FROM producer_acks
UNION ALL SELECT 'acked_offsets', count(*), count(DISTINCT (kafka_partition, kafka_offset))
          FROM producer_acks WHERE error IS NULL
