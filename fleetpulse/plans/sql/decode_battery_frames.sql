SELECT * FROM battery_frames
