-- uses: audio_clips, winning_calls, transcript_extract
SELECT path, octet_length(content) AS n_bytes, call_id, transcript, if(call_id IS NULL, 'no_reply', error) AS error
FROM audio_clips
LEFT JOIN winning_calls ON endpoint = 'speech' AND input_sha256 = sha256(content)
LEFT JOIN transcript_extract USING (call_id)
