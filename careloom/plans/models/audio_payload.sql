-- uses: audio_clips
SELECT path, unnest(['split_int', 'split_str', 'inputs']) AS shape,
       unnest([
           '{"dataframe_split":{"columns":[0],"data":[["' || base64(content) || '"]]}}',
           '{"dataframe_split":{"columns":["0"],"data":[["' || base64(content) || '"]]}}',
           '{"inputs":["' || base64(content) || '"]}'
       ]) AS payload
FROM audio_clips
