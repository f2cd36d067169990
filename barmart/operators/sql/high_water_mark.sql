SELECT mark AS high_water_mark FROM first_mark
