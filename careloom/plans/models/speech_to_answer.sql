-- uses: transcribe_audio, winning_calls, answer_extract
SELECT path AS audio_path, transcript, answer, speech.body AS speech_raw, assistant.body AS agent_raw,
       coalesce(error, if(assistant.call_id IS NULL, 'no_answer', NULL)) AS error
FROM transcribe_audio AS clip
LEFT JOIN winning_calls AS speech ON speech.call_id = clip.call_id
LEFT JOIN winning_calls AS assistant ON assistant.endpoint = 'assistant' AND assistant.input_sha256 = sha256(transcript)
LEFT JOIN answer_extract ON answer_extract.call_id = assistant.call_id
