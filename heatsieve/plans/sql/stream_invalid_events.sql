-- uses: invalid_events
SELECT raw_message, validation_reason FROM invalid_events
