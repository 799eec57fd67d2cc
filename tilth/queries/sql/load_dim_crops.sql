-- uses: profiles
FROM profiles
