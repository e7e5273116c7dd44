-- Every record of the landed exports.
FROM @export_records
