{{packed_day($1)}} + {{packed_clock($2)}}::TIME
