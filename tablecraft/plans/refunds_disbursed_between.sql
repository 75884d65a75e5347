-- Refund disbursements in a period; :start_date and :end_date are bound by the caller, NULL for an open side.
SELECT *
FROM refund_records
WHERE disbursement_date >= coalesce(:start_date, disbursement_date)
  AND disbursement_date <= coalesce(:end_date, disbursement_date)
