-- uses: message_texts
SELECT value_text AS value FROM message_texts WHERE topic = 'order'
