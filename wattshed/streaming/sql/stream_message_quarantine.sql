-- uses: validated_messages
SELECT * EXCLUDE (body, timestamp) FROM validated_messages WHERE reason IS NOT NULL
